"""Credit-risk features, feature selection and default scoring on Apache Spark."""

__version__ = "0.1.0"
