"""Graph analysis of the payment network and account ownership."""
