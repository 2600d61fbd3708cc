"""Reading registers and storing marts, scores and the address cache."""
