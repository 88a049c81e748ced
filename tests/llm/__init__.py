"""Tests for the corpus operators. All texts generated by these tests are synthetic."""
