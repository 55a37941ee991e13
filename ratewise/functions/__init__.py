"""Column expressions shared by the jobs: rating scale, titles, UTC times, hash order."""
