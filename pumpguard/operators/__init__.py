"""DataFrame -> DataFrame operators over readings, features and scores."""
