"""DataFrame operators of the trip analytics and the credential audit."""
