"""Before/after analysis of click-through rate (CTR) lift following a change to a video channel."""
