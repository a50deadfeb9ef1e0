"""Test suite for firmroll. All companies, addresses and contacts in the test data are fictional."""
