"""Preprocessing stages, learners and hyperparameter search, built on ``pyspark.ml``."""
