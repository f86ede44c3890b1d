"""The array arithmetic that tasks apply to one bounded batch of rows."""
