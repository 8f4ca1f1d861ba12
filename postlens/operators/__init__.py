"""DataFrame-to-DataFrame operators over posts, documents, gazetteers and graphs."""
