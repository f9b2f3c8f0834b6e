"""Statistical models that complement the rule-based indicators."""
