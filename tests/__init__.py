"""Tests for the platelens library."""
