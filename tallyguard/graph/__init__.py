"""Graph algorithms on the payment network, implemented as iterative joins and aggregations.

Each iteration checkpoints its state to the shared directory. This truncates lineage, so losing an
executor reruns at most one iteration's tasks.
"""
