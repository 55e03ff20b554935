from tablegap.cli import main

main()
