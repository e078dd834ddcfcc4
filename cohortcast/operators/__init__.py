"""DataFrame -> DataFrame building blocks of the campaign."""
