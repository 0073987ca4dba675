"""Models trained on word counts to build topic tables and impute missing metadata."""
