"""Writers: feed text export, landed tables, result payload delivery."""
