"""Low-cost estimates from mergeable sketches, for sizing a load before it runs."""
