"""Jobs that compose operators to move a warehouse from one consistent state to the next."""
