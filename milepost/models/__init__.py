"""Training and scoring for models built on fleet data."""
