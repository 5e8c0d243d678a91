"""Individual job steps, runnable in isolation to inspect their effect on the raw tables."""
