"""The three model families, with hyperparameter tuning and persistence.

Cross-validation, grid search and learning curves need over a thousand fits. Running them one at a
time would scan the data about a million times, so each family fits all its candidates on all training
sets in shared passes: tasks compute partial aggregates over their own rows, and Spark sums them.
"""
