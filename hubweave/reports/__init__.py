"""Reports on prices, channels, accounts, storage and hub contents."""
