"""Passenger data: cleaning, feature engineering and classifier comparison."""
