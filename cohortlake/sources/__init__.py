"""Reading staged extracts and writing warehouse tables."""
