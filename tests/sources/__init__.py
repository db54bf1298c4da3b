"""Tests for filmloom.sources."""
