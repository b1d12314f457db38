"""Graph jobs over the place hierarchy and the route network.

All jobs iterate to convergence and checkpoint their state to shared storage after each iteration.
"""
