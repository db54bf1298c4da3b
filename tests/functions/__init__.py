"""Tests for filmloom.functions."""
