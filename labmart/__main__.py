from labmart.cli import main

main()
