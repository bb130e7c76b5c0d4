"""Column expressions for exact monetary arithmetic, text and UTC timestamps."""
