"""Graph analytics and machine learning models for customers and products."""
