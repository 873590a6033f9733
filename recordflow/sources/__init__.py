"""Reading line tables, text files, cell tables and warehouse tables; writing text and rejects."""
