"""Win and score models on MLlib: splitting, scaling, training, tuning, persistence and scoring."""
