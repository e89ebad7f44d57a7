"""Fund tracing across the account graph."""
