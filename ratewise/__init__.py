"""Rating analytics and baseline recommenders on Spark.

Loads a rating history and a film catalogue, makes a reproducible stratified holdout split
with no unseen users or films, profiles the training set, and fits sequential shrunken
film, user, genre and release-year effects, tuning the penalty over whole grids in a fixed
number of passes over the data.
"""
