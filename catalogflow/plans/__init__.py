"""The daily and weekly flows, composed from the operators, and the checkpoint ledger they share."""
