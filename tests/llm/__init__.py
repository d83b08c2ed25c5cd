"""Tests for the corpus operators. All texts, pages and PII in these tests are synthetic."""
