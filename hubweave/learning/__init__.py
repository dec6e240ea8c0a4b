"""Models for imputing missing master data and scoring accounts."""
