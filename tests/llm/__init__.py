"""Tests for the corpus operators. All text that they generate is synthetic."""
