"""DataFrame -> DataFrame operators, grouped by the part of the service they model."""
