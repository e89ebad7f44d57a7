"""Structural detection of laundering typologies in the ledger. Labels never affect what is detected."""
