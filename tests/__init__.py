"""Tests for the callsheet library."""
