"""Load deliveries of raw lines into a study and merge subsequent deliveries."""
