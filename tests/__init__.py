"""Tests for the wellbook library. All rows built by the tests are synthetic."""
