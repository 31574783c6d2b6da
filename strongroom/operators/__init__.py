"""DataFrame transformations that implement Data Vault rules independently of any specific vault."""
