"""Storage for results. Every write goes to a new folder and is published afterwards; nothing is ever deleted."""
