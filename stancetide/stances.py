"""Stance label constants."""

NEUTRAL = "neutral"
FOR = "for"
AGAINST = "against"

# Ordered by class index, matching the order of a scorer's output scores.
STANCES = (NEUTRAL, FOR, AGAINST)

# The non-neutral stances.
SIDES = (FOR, AGAINST)

# Label for comments that have no text to classify.
UNLABELLED = "unlabelled"
