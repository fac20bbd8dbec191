"""Models trained on market history, fitted with MLlib and applied as plain column expressions."""
