"""Nearest neighbour search without an all-pairs comparison.

Input points have columns `id` (bigint), `vector` (finite doubles) and `label` (int). Results have
one row per query `id` with a `neighbours` array of (`squared_distance`, `id`, `label`) structs,
sorted ascending by distance and then by id.
"""
