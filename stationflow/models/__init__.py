"""Machine learning models trained with Spark and stored as workspace tables."""
