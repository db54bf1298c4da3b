"""Tests for filmloom.operators."""
