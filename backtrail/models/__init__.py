"""Models that predict or explain decisions from past activity, trained with Spark MLlib."""
