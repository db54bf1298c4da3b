"""Tests for filmloom.models."""
