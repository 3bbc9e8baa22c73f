"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

The minimum-cost edit sequence is a shortest path, found with the Viterbi algorithm. Long
conversations are split into chunks that are solved in parallel using rank convergence (Maleki,
Musuvathi and Mytkowicz, 2014): each chunk starts from guessed costs, which quickly converge to the
true costs up to a constant offset that does not affect the chosen path.
"""
