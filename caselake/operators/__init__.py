"""DataFrame -> DataFrame operators over case tables."""
