"""Statistical models on warehouse data: early warnings, school effects and learner profiles."""
