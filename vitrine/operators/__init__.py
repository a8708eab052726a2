"""DataFrame -> DataFrame operators. None of them triggers a Spark action."""
