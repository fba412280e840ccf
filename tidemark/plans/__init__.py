"""Composed jobs: the stage runners, the table store and the named query catalog."""
