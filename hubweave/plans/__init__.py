"""Load plans: the steps of both feeds, and the jobs that apply them to a stored hub."""
