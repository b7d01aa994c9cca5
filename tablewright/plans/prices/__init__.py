"""Car price models: data splits, training, hyperparameter tuning and model comparison."""
