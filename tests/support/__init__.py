"""Test helpers. All names, addresses, phone numbers and emails in the tests are synthetic."""
