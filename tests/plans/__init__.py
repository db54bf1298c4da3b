"""Tests for filmloom.plans."""
