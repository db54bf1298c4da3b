"""Tests for filmloom.streaming."""
