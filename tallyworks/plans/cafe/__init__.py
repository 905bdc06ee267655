"""Sales, app and customer analytics for a cafe chain."""
