"""Column expressions: typing of export text and ratio arithmetic."""
