"""Complete batch jobs over a folder of topic exports."""
