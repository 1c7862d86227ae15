"""DataFrame -> DataFrame analyses, one module per subject."""
