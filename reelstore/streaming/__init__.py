"""Structured Streaming versions of the till replay, billing, audit and registration jobs.

Every job reads a landing folder of feed files and runs the rules of its batch
counterpart on each micro-batch (see :mod:`reelstore.streaming.batches`).
``run_until_caught_up`` drives any of them over what has arrived so far; a stopped
job goes on from its checkpoint without repeating committed batches.
"""
